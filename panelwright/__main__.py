"""Entry point for ``python -m panelwright`` and for ``spark-submit``."""

import sys

from panelwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
