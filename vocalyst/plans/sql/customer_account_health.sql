-- Customers with contracts and feedback: volume and discount beside feedback and bug counts.
WITH lines AS (
    SELECT lower(trim(kunde, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS customer, CASE WHEN regexp_full_match(replace(gesamt, ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN CAST(replace(gesamt, ',', '.') AS DECIMAL(30,10)) ELSE CAST(0 AS DECIMAL(30,10)) END AS revenue, CASE WHEN regexp_full_match(replace(prozent, ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN CAST(replace(prozent, ',', '.') AS DECIMAL(30,10)) ELSE CAST(0 AS DECIMAL(30,10)) END AS d_raw
    FROM contract_lines WHERE kunde IS NOT NULL
),
contract AS (
    SELECT customer, CAST(count(*) AS BIGINT) AS n_lines, CAST(round_even(sum(revenue), 2) AS DOUBLE) AS net_volume,
        CAST(round_even((CAST(CAST(sum(CASE WHEN d_raw <= 1 THEN d_raw * 100 ELSE d_raw END) * 1000000000000 AS HUGEINT) // count(*) AS DECIMAL(38,0)) * 0.000000000001), 2) AS DOUBLE) AS avg_discount_pct
    FROM lines GROUP BY customer
),
feedback AS (
    SELECT lower(trim(customer, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS customer, CAST(count(*) AS BIGINT) AS n_feedback,
        CAST(count(*) FILTER (WHERE category = 'Bug/Performance') AS BIGINT) AS n_bug
    FROM backlog_items WHERE customer IS NOT NULL GROUP BY 1
)
SELECT c.customer, n_lines, net_volume, avg_discount_pct, n_feedback, n_bug
FROM contract c JOIN feedback f USING (customer) WHERE c.customer <> ''
