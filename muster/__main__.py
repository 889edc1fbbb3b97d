"""Run as ``python -m muster``, or pass this file to ``spark-submit``."""

import sys

from muster.cli import main

sys.exit(main())
