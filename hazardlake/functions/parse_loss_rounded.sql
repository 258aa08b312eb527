-- Strict loss parser: the suffix is the last raw character; no suffix needs an integer; suffixed values round half to even.
WITH t AS (
  SELECT staging_id, economic_loss AS s, upper(right(economic_loss, 1)) AS suf,
         trim(left(economic_loss, length(economic_loss) - 1)) AS rest
  FROM raw_events
)
SELECT staging_id,
  CASE WHEN s IS NULL OR s = '' THEN NULL
       WHEN suf IN ('K', 'M', 'B') THEN
            CASE WHEN regexp_full_match(rest, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(round_even(CAST(rest AS DOUBLE) * CASE suf WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 ELSE 1e9 END, 0) AS BIGINT) END
       WHEN regexp_full_match(s, '[ \t\n\r\x0b\f]*[+-]?[0-9]+[ \t\n\r\x0b\f]*')
            THEN TRY_CAST(regexp_replace(s, '^[ \t\n\r\x0b\f]+|[ \t\n\r\x0b\f]+$', '', 'g') AS BIGINT)
  END AS economic_loss_usd
FROM t
