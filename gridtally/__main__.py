import sys

from gridtally.cli import main

sys.exit(main())
