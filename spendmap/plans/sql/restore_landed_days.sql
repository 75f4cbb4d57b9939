SELECT dt, line, landed AS cnt_before, sent AS cnt_after FROM line_copies WHERE sent <> landed
