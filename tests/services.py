"""A scripted stub of the drafting service that returns synthetic replies."""

import json
from pathlib import Path
from uuid import uuid4

from earlybell.drafting.protocol import Reply


def make_scripted_service(request_log_dir, script=None):
    """Return a stub service that drafts a message for every requested student.

    ``script`` maps ``(batch_no, attempt)`` to an exception to raise or a reply to return instead.
    Each request is recorded as a file, since the service runs in other processes.
    """
    Path(request_log_dir).mkdir(exist_ok=True)

    def service(request):
        Path(request_log_dir, uuid4().hex).write_text(json.dumps(request._asdict()))
        override = (script or {}).get((request.batch_no, request.attempt))
        if isinstance(override, Exception):
            raise override
        drafts = [
            {
                "student_id": student["student_id"],
                "facilitator_summary": "Call.",
                "whatsapp_message": "Hello",
            }
            for student in json.loads(request.payload)
        ]
        return override or Reply(
            json.dumps([{"type": "tool_use", "input": {"students": drafts}}]),
            "tool_use",
            150,
            80,
        )

    return service


def read_recorded_requests(request_log_dir):
    return [json.loads(path.read_text()) for path in Path(request_log_dir).iterdir()]
