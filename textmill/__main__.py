"""Entry point for ``python -m textmill`` and ``spark-submit``."""

from textmill.cli import main

if __name__ == "__main__":
    main()
