"""Entry point for ``python -m newslake`` and ``spark-submit``."""

from newslake.cli import main

if __name__ == "__main__":
    main()
