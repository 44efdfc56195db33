"""Archives that lack a segment. The pages are made up."""

from __future__ import annotations

import pytest

from dxflow.llm import warc

PLAIN = "HTTP/1.1 200 OK\r\n\r\n" + "one two three " * 5
CHUNKED = "HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + "5\r\nabcde\r\n" * 9 + "0\r\n\r\n"


def _segment(block: str, number: int) -> str:
    """One of three records that hold the block."""
    size = len(block) // 3 + 1
    content = block[(number - 1) * size : number * size]
    lines = ["WARC/1.1", f"WARC-Type: {'response' if number == 1 else 'continuation'}", f"WARC-Record-ID: <r{number}>"]
    lines += ["WARC-Target-URI: urn:page:7", "WARC-Payload-Digest: sha256:0", f"WARC-Segment-Number: {number}"]
    lines += ["WARC-Segment-Origin-ID: <r1>"] if number > 1 else []
    lines += [f"WARC-Segment-Total-Length: {len(block)}"] if number == 3 else []
    return "\r\n".join([*lines, f"Content-Length: {len(content)}", "", content, "", ""])


@pytest.mark.parametrize("block", [PLAIN, CHUNKED])
def test_a_missing_segment_is_an_error(spark, tmp_path, block):
    for missing in (None, 1, 2, 3):
        path = tmp_path / f"{missing}.warc"
        path.write_bytes("".join(_segment(block, k) for k in (3, 1, 2) if k != missing).encode())
        found = warc.read_archives(spark, str(path))
        if missing is None:
            assert bytes(found.first().payload) == warc.payload(block.encode())[0]
        else:
            with pytest.raises(Exception, match="segments are missing"):
                found.collect()
