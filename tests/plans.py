"""Physical-plan text of a DataFrame, for plan-shape assertions."""

import contextlib
import io


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()
