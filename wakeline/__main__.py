"""Entry point for ``python -m wakeline``; can also be passed to ``spark-submit``."""

import sys

from wakeline.cli import main

sys.exit(main())
