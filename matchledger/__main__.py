import sys

from matchledger.cli import main

sys.exit(main())
