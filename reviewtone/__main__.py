"""Entry point for ``python -m reviewtone`` and ``spark-submit``."""

from reviewtone.cli import main

if __name__ == "__main__":
    main()
