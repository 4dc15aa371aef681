"""Entry point for ``python -m geodispatch`` and ``spark-submit geodispatch/__main__.py``."""

from geodispatch.cli import main

if __name__ == "__main__":
    main()
