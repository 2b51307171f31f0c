"""Entry point for ``python -m shelflake`` and for ``spark-submit``."""

from shelflake.cli import main

if __name__ == "__main__":
    main()
