"""CLI entry point for ``python -m eventlake`` and ``spark-submit``."""

from eventlake.cli import main

if __name__ == "__main__":
    main()
