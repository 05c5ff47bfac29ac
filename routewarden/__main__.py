"""Entry point for ``python -m routewarden`` and for ``spark-submit``."""

import sys

from routewarden.cli import main

if __name__ == "__main__":
    sys.exit(main())
