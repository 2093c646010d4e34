"""Entry point for ``python -m aidsift``; can also be passed to ``spark-submit``."""

from aidsift.cli import main

if __name__ == "__main__":
    main()
