-- User and assistant turns without retrieved context.
SELECT conv_id, turn, role, text FROM (SELECT DISTINCT ON (conv_id, turn) * FROM chat_turns)
WHERE role IN ('user', 'assistant')
  AND NOT (role = 'user' AND contains(text, 'VERFÜGBARER KONTEXT (Auszüge aus den Daten):'))
