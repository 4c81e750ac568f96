import sys
from pathlib import Path

# the made-up tables of rows.py, whatever way pytest imports the tests
sys.path.insert(0, str(Path(__file__).parent))
