"""Client for the external language service that labels reviews. This code runs on the executors."""

import json
import os
import sys
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.parse import urlsplit
from urllib.request import Request, urlopen

from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes review text and returns a JSON object of labels; raises OSError on failure.
LabelService = Callable[[str], str]


@dataclass(frozen=True)
class HttpLabelService:
    """HTTP client that posts ``{"review_text": ...}`` to a URL.

    The API key is read on the executors from the environment variable named by ``key_variable``, so it
    never appears in a query plan, a log or the audit trail.
    """

    url: str
    key_variable: str | None = None
    timeout_seconds: float = 10.0

    @property
    def name(self) -> str:
        """The hostname only, since the rest of the URL may contain secrets."""
        return urlsplit(self.url).hostname

    def __call__(self, text: str) -> str:
        request = Request(
            self.url,
            json.dumps({"review_text": text}).encode(),
            {"Content-Type": "application/json"},
        )
        if self.key_variable:
            request.add_unredirected_header(
                "Authorization", f"Bearer {os.environ[self.key_variable].strip()}"
            )
        with urlopen(request, timeout=self.timeout_seconds) as response:
            return response.read().decode(errors="replace")


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum attempts per text in one run, with a backoff that doubles after each failure."""

    attempts: int = 3
    first_pause_seconds: float = 1.0


def request_labels(
    service: LabelService,
    text: str,
    expected_labels: Mapping[str, Sequence[str]],
    policy: RetryPolicy,
) -> Iterator[dict]:
    """Call the service, retrying failed requests and invalid responses, and yield a record of each attempt.

    ``expected_labels`` maps each required label to its allowed values; an empty sequence allows any non-blank text.
    """
    for attempt in range(1, policy.attempts + 1):
        record = {
            "attempt": attempt,
            "requested_at": datetime.now(UTC),
            "response": None,
            "error": None,
        }
        try:
            record["response"] = service(text)
            _validate_response(json.loads(record["response"]), expected_labels)
        except (OSError, HTTPException, ValueError) as error:
            record["error"] = f"{type(error).__name__}: {error}"
        yield record
        if record["error"] is None or attempt == policy.attempts:
            return
        time.sleep(policy.first_pause_seconds * 2 ** (attempt - 1))


def _validate_response(
    response: object, expected_labels: Mapping[str, Sequence[str]]
) -> None:
    for name, allowed in expected_labels.items():
        value = response.get(name) if isinstance(response, dict) else None
        if (
            not isinstance(value, str)
            or not value.strip()
            or (allowed and value.strip(" ").lower() not in allowed)
        ):
            raise ValueError(f"the answer has no usable {name}")
