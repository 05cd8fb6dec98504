"""CLI entry point: run ``python -m shelfcast`` or pass this file to ``spark-submit``."""

from shelfcast.cli import main

if __name__ == "__main__":
    main()
