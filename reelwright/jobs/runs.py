"""Run metadata for every job, stored alongside its outputs."""

import json
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from reelwright.sources.store import Store


@contextmanager
def recorded_run(
    store: Store, job: str, tolerated: type[Exception] | None = None
) -> Iterator[None]:
    """Write the block's status, errors and duration to ``_runs/<job>/``, whether or not it fails.

    An exception of type ``tolerated`` is still recorded as a failure, but is not re-raised.
    """
    started_at = datetime.now(UTC)
    start_monotonic = time.monotonic()
    errors = []
    try:
        yield
    except BaseException as error:
        errors.append(f"{type(error).__name__}: {error}")
        if tolerated is None or not isinstance(error, tolerated):
            raise
    finally:
        record = {
            "job": job,
            "status": "failed" if errors else "completed",
            "errors": errors,
            "started_at": started_at.isoformat(),
            "duration_seconds": round(time.monotonic() - start_monotonic, 3),
        }
        path = f"{store.root}/_runs/{job}/{started_at:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}.json"
        store.files.create_text(path, json.dumps(record, indent=2))
