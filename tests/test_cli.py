"""Test the command-line interface."""

from stagewarden import cli


def test_prints_or_saves_query_result(
    spark, sample_dir, output_dir, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(["executive_kpis", sample_dir])
    assert "compliance_rate" in capsys.readouterr().out
    cli.main(
        [
            "unverified_downstream",
            sample_dir,
            "--lookback-days",
            "7",
            "--save",
            output_dir,
        ]
    )
    assert "last 7 days" in spark.read.parquet(output_dir).first().v4_note
