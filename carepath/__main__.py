"""``python -m carepath ...`` runs the command-line jobs (see ``carepath.cli``)."""

import sys

from carepath.cli import main

sys.exit(main())
