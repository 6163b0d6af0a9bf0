-- Ordered messages per conversation.
WITH t AS (SELECT DISTINCT ON (conv_id, turn) conv_id, turn, role, text FROM chat_turns)
SELECT conv_id, list({'turn': turn, 'role': role, 'text': text} ORDER BY turn) AS messages, CAST(count(*) AS BIGINT) AS n_turns
FROM t GROUP BY conv_id
