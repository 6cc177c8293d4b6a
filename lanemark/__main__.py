"""CLI entry point: run ``python -m lanemark`` or pass this file to ``spark-submit``."""

from lanemark.cli import main

if __name__ == "__main__":
    main()
