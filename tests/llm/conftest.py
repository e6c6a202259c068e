"""Autouse check that corpus operator tasks do not need the library installed on workers."""

from __future__ import annotations

from io import BytesIO

import pytest
from pyspark import cloudpickle
from pyspark.serializers import CloudPickleSerializer


class SelfContainedPickler(cloudpickle.CloudPickler):
    """Pickler that rejects functions and classes a worker would have to import from the library."""

    def reducer_override(self, obj):
        module, name = (
            getattr(obj, attr, None) or "" for attr in ("__module__", "__qualname__")
        )
        if module.startswith("tripline."):
            assert (
                module.startswith("tripline.llm") or "<locals>" in name
            ), f"{module}.{name}"
        return super().reducer_override(obj)


@pytest.fixture(autouse=True)
def tasks_need_no_installed_library(monkeypatch):
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer, task):
        SelfContainedPickler(BytesIO()).dump(task)
        return original_dumps(serializer, task)

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)
