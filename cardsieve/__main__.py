"""Run a job: `python -m cardsieve --help`."""

import sys

from cardsieve.cli import main

sys.exit(main())
