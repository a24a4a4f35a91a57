-- The stripped lines of well-named clearing files, headers and trailers apart, each with its fault or null.
-- uses: delivered_lines
WITH stripped AS (
    SELECT path, line_no, regexp_replace(text, '^\s+|\s+$', '', 'g') AS t
    FROM delivered_lines
    WHERE feed = 'clearing' AND path SIMILAR TO '(.*/)?IP755120-AA[^/]*\.txt' AND text NOT LIKE '%IP755120-AA%'
)
SELECT *, CASE
    WHEN length(t) <> 671 THEN 'length'
    WHEN NOT list_bool_and([
        number SIMILAR TO '-?\d+'
        FOR number IN [
            t[36:41], t[42:53], t[98:100], t[315:316], t[319:321], t[322:333], t[353:354], t[358:375], t[501:503]
        ]
    ]) THEN 'field'
    WHEN t[74:85] || t[416:421] || t[493:498] NOT SIMILAR TO '\d+'
        OR try_strptime('20' || t[74:85], '%Y%m%d%H%M%S') IS NULL
        OR try_strptime('20' || t[416:421], '%Y%m%d') IS NULL
        OR try_strptime('20' || t[493:498], '%Y%m%d') IS NULL THEN 'field'
END AS fault
FROM stripped
