"""Entry point for ``python -m cardsieve``."""

import sys

from cardsieve.cli import main

sys.exit(main())
