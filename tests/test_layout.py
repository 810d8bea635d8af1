"""The library stands alone: it imports nothing from outside the package."""

from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]


def test_library_and_tests_do_not_import_outside_code():
    outside = ["_" + "checks", "__spark" + "_entry__"]
    for folder in ("zipscope", "tests"):
        for path in (ROOT / folder).rglob("*.py"):
            text = path.read_text()
            assert not any(f"import {n}" in text or f"from {n}" in text for n in outside), path


def test_every_module_imports():
    import importlib
    for path in (ROOT / "zipscope").rglob("*.py"):
        name = ".".join(path.relative_to(ROOT).with_suffix("").parts)
        importlib.import_module(name.removesuffix(".__init__"))
