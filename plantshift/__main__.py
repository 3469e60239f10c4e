import sys

from plantshift.cli import main

sys.exit(main())
