"""Entry point for ``python -m stagewarden`` and ``spark-submit``."""

from stagewarden.cli import main

main()
