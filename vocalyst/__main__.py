import sys

from vocalyst.cli import main

sys.exit(main())
