"""Every module imports in a fresh interpreter, before any Spark session exists."""

import pkgutil
import subprocess
import sys
from pathlib import Path

import pushlake

REPO = Path(__file__).resolve().parents[1]


def test_modules_import_without_a_session():
    names = [m.name for m in pkgutil.walk_packages(pushlake.__path__, "pushlake.")]
    code = "import importlib\n" + "".join(f"importlib.import_module({n!r})\n" for n in names)
    done = subprocess.run([sys.executable, "-c", code], cwd=REPO, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-2000:]
    assert len(names) > 20
