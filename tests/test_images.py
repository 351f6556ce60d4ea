"""Images: landing files, pairing with messages, refusals, conflicts and stored objects."""

import collections
import hashlib
import re

import oracles


def _files(folder):
    return {r["path"]: r["content"] for r in oracles.table(folder, "image_files")}


def _key_text(image):
    return str(int(image)) if image is not None and float(image).is_integer() else None


def test_real_landing_folder(spark, tmp_path):
    from fleetwatch.sources.files import load_images as keyed, read_landing_folder
    # Made-up image bytes and stray files of the kinds a landing folder collects.
    for name, data in {"12.jpg": b"\xff\xd8twelve", "007.jpg": b"", "5.JPG": b"x", "5.png": b"x",
                       "9_thumb.jpg": b"x", ".partial.jpg": b"x", "notes.db": b"x"}.items():
        (tmp_path / name).write_bytes(data)
    files = read_landing_folder(spark, str(tmp_path))
    got = {r.key: (r.length, r.md5) for r in keyed(files, folder="file:" + str(tmp_path)).collect()}
    # Spark lists no zero-length file, so the empty 007.jpg does not appear.
    assert got == {"12": (8, hashlib.md5(b"\xff\xd8twelve").hexdigest())}
