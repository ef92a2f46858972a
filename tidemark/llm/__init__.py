"""Operators for preparing language-model training data from web text.

Functions that run in Python workers are serialised by value, so executors
need not have this library installed.
"""

import sys

from tidemark.session import shipped

shipped(sys.modules[__name__])
