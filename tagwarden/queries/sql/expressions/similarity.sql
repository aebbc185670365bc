-- The similarity of the lower-cased texts `a` and `b`. While `a` is read, `ends` holds for each
-- length of common subsequence the shortest start of `b` that contains one.
CASE WHEN a = b THEN 100 WHEN a = '' OR b = '' THEN 0 ELSE round_even(200 * (len(list_reduce(
    [[unicode(letter)] FOR letter IN string_split(a, '')],
    lambda ends, code: list_filter(
        [least(ends[k + 1], ends[k] + nullif(instr(b[ends[k] + 1:], chr(code[1])),
            0))::INT FOR k IN range(len(ends) + 1)],
        lambda place: place IS NOT NULL),
    [0])) - 1) / (length(a) + length(b)), 0) END::BIGINT
