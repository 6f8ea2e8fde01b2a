"""Entry point for ``python -m opsmetrics`` and for ``spark-submit``."""

from opsmetrics.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
