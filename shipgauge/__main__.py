"""CLI entry point. Run ``python -m shipgauge`` or pass this file to spark-submit."""

from shipgauge.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
