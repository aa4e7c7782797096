import sys

from txnrisk.cli import main

sys.exit(main())
