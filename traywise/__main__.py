"""Entry point for ``python -m traywise`` and ``spark-submit``."""

from traywise.cli import main

if __name__ == "__main__":
    main()
