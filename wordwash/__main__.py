"""CLI entry point for ``python -m wordwash`` and ``spark-submit``."""

from wordwash.cli import main

if __name__ == "__main__":
    main()
