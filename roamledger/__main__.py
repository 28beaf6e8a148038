"""Entry point for ``python -m roamledger`` and ``spark-submit``."""

import sys

from roamledger.cli import main

sys.exit(main())
