"""Table folders for tests: those of another folder, some of them replaced."""

from __future__ import annotations

import os


def with_tables(source: str, target, **replaced) -> str:
    """Link the tables of ``source`` into the new folder ``target``, and write ``replaced`` ones there."""
    target = str(target)
    for file in os.listdir(source):
        if file.removesuffix(".parquet") not in replaced:
            os.symlink(os.path.join(source, file), os.path.join(target, file))
    for name, df in replaced.items():
        df.write.parquet(os.path.join(target, f"{name}.parquet"))
    return target
