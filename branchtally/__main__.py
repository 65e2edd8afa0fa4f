"""Entry point for ``python -m branchtally`` and ``spark-submit``."""

from branchtally.cli import main

if __name__ == "__main__":
    main()
