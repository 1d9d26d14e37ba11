"""Entry point for ``python -m rollcall`` and ``spark-submit``."""

from rollcall.cli import main

if __name__ == "__main__":
    main()
