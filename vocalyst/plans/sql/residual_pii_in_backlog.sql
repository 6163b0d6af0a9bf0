-- Backlog rows whose text still holds e-mail, phone-like or IBAN patterns.
SELECT row_no, customer, text, kinds FROM (
    SELECT row_no, customer, text, list_filter([
        CASE WHEN regexp_matches(text, '[\p{L}\p{Mn}\p{Mc}\p{Me}\p{Nd}\p{Nl}\p{Pc}.-]+@[\p{L}\p{Mn}\p{Mc}\p{Me}\p{Nd}\p{Nl}\p{Pc}.-]+\.[\p{L}\p{Mn}\p{Mc}\p{Me}\p{Nd}\p{Nl}\p{Pc}]+') THEN 'email' END,
        CASE WHEN regexp_matches(text, '(?:\+49|0)[1-9][0-9\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}/-]{7,}') THEN 'phone' END,
        CASE WHEN regexp_matches(text, 'DE[\p{Nd}]{2}(?:[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]?[\p{Nd}]{4}){4}[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]?[\p{Nd}]{2}') THEN 'iban' END], lambda k: k IS NOT NULL) AS kinds
    FROM backlog_items WHERE text IS NOT NULL)
WHERE len(kinds) > 0
