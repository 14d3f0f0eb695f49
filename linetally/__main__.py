import sys

from linetally.cli import main

sys.exit(main())
