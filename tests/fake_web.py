"""A fake archive host that serves ``requests`` sessions in-process and logs every request."""

import io
import json
import time
from collections import Counter
from dataclasses import dataclass, field
from pathlib import Path
from urllib.parse import parse_qsl, unquote, urlsplit

import requests

from mirrorline.sources.hosts import HttpHost, new_session
from tests.support import BASE_URL, ENDPOINT, LANDING_HTML, build_listing_xml


class _TruncatedBody(io.BytesIO):
    def read(self, size=-1):
        if self.tell():
            raise ConnectionResetError
        return super().read(1)


@dataclass
class FakeWeb(requests.adapters.BaseAdapter):
    """Serves ``objects`` by key, with landing pages and paginated listings.

    ``faults`` maps a URL suffix to the faults injected into successive requests: an HTTP status, ``"refuse"``
    for a connection error, ``"cut"`` for a truncated body, or a callback. Later requests succeed.
    """

    journal: Path
    objects: dict = field(default_factory=dict)
    faults: dict = field(default_factory=dict)
    delay: float = 0.0
    _asked: Counter = field(default_factory=Counter)

    def host(self):
        return HttpHost(self._session)

    def _session(self):
        session = new_session()
        session.trust_env = False
        session.mount("https://", self)
        session.mount("http://", self)
        return session

    def send(self, request, timeout=None, **kwargs):
        url = unquote(request.url)
        start_time = time.time()
        time.sleep(self.delay)
        with open(self.journal, "a") as log_file:
            log_file.write(
                json.dumps(
                    {
                        "url": url,
                        "start": start_time,
                        "end": time.time(),
                        "timeout": timeout,
                    }
                )
                + "\n"
            )

        url_faults = next(
            (faults for suffix, faults in self.faults.items() if url.endswith(suffix)),
            [],
        )
        fault = (
            url_faults[self._asked[url]] if self._asked[url] < len(url_faults) else None
        )
        self._asked[url] += 1
        if fault == "refuse":
            raise requests.ConnectionError
        if callable(fault):
            fault()
        body = self._body(request.url)
        response = requests.Response()
        response.status_code = (
            fault if isinstance(fault, int) else 404 if body is None else 200
        )
        response.raw = _TruncatedBody(body) if fault == "cut" else io.BytesIO(body)
        return response

    def close(self):
        pass

    def _body(self, url):
        if url.startswith(f"{BASE_URL}/?prefix="):
            return LANDING_HTML.encode()
        if url.startswith(f"{ENDPOINT}?"):
            return self._listing(
                dict(parse_qsl(urlsplit(url).query, keep_blank_values=True))
            ).encode()
        return self.objects.get(unquote(url).removeprefix(f"{BASE_URL}/"))

    def _listing(self, query):
        prefix = query["prefix"]
        page_size = int(query["max-keys"])
        relative_keys = (
            key.removeprefix(prefix) for key in self.objects if key.startswith(prefix)
        )
        names = sorted(
            {
                prefix + "".join(key.partition(query["delimiter"])[:2])
                for key in relative_keys
            }
        )
        names = [name for name in names if name > query.get("marker", "")]
        page = names[:page_size]
        directories = [name for name in page if name.endswith("/")]
        keys = [name for name in page if name not in directories]
        return build_listing_xml(
            keys, directories, len(names) > page_size, page[-1] if directories else None
        )

    def requests(self):
        """Return the requests logged by all tasks, ordered by start time."""
        lines = self.journal.read_text().splitlines() if self.journal.exists() else []
        return sorted(map(json.loads, lines), key=lambda request: request["start"])

    def requested_keys(self):
        """Return the request count for each object key."""
        urls = (request["url"] for request in self.requests())
        return Counter(
            url.removeprefix(f"{BASE_URL}/") for url in urls if "?" not in url
        )

    def most_in_flight(self):
        entries = self.requests()
        return max(
            sum(other["start"] <= entry["start"] < other["end"] for other in entries)
            for entry in entries
        )
