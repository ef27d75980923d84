"""Entry point for ``python -m mirrorline`` and for ``spark-submit``."""

import sys

from mirrorline.cli import main

if __name__ == "__main__":
    sys.exit(main())
