"""The README names only jobs that exist."""

import os
import re

from ordertide.__main__ import find_job

README = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "README.md")


def test_every_listed_job_exists():
    text = open(README, encoding="utf-8").read()
    section = text[text.index("## Jobs"):text.index("## Text corpora")]
    names = set(re.findall(r"`([a-z_]+)`", section))
    assert len(names) > 60
    for name in names:
        assert callable(find_job(name)), name
