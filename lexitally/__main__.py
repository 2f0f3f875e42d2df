"""Entry point for ``python -m lexitally`` and for ``spark-submit``."""

from lexitally.cli import main

if __name__ == "__main__":
    main()
