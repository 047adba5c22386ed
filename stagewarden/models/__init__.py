"""Models trained on the deployment log and the inventory."""
