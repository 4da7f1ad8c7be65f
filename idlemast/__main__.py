"""Entry point for ``python -m idlemast`` and ``spark-submit``."""

from idlemast.cli import main

if __name__ == "__main__":
    main()
