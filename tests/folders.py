"""Look at written output as another tool would."""

from pathlib import Path


def read_single_file(folder: Path) -> list[str]:
    """The lines of a folder's one data file."""
    [part] = folder.glob("part-*")
    return part.read_text().splitlines()


def fingerprint(folder: Path) -> dict[str, int]:
    """Changes whenever a file in the folder is written."""
    return {path.name: path.stat().st_mtime_ns for path in folder.iterdir()}
