"""A loader for a speech model behind an HTTP scoring endpoint."""

import json
import time
from collections.abc import Callable, Mapping
from datetime import timedelta
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from textmill.models import Model

# HTTP status codes returned by an overloaded or cold-starting endpoint.
RETRYABLE_STATUS_CODES = (429, 502, 503, 504)


def create_remote_speech_model(
    url: str,
    get_headers: Callable[[], Mapping[str, str]] = dict,
    *,
    input_field: str = "dataframe_records",
    timeout: timedelta = timedelta(seconds=300),
    pauses: tuple[float, ...] = (1, 4, 16),
) -> Model:
    """Create a speech model for ``Models(wire_format=True)`` that posts one full recording per call.

    ``get_headers`` runs on the executor for every request, so credentials can be refreshed and need
    not be serialised with the job. ``pauses`` lists the backoff delay, in seconds, before each retry
    of a request that failed with a retryable status code.
    """

    def post(body: bytes) -> str:
        request = Request(
            url, body, {"Content-Type": "application/json", **get_headers()}
        )
        with urlopen(request, timeout=timeout.total_seconds()) as response:
            return response.read().decode()

    def transcribe(payload: str, file_type: str | None) -> str:
        body = json.dumps({input_field: [payload]}).encode()
        for retry_delay in pauses:
            try:
                return post(body)
            except HTTPError as error:
                if error.code not in RETRYABLE_STATUS_CODES:
                    raise
            time.sleep(retry_delay)
        return post(body)

    return transcribe
