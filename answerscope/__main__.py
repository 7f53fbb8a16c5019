import sys

from answerscope.cli import main

sys.exit(main())
