"""Entry point for ``python -m ledgerloom`` and ``spark-submit``."""

import sys

from ledgerloom.cli import main

sys.exit(main())
