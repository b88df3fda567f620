"""Entry point for ``python -m chaincrew`` and for ``spark-submit``."""

from chaincrew.cli import main

if __name__ == "__main__":
    main()
