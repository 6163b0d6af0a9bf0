-- Published extracts of one module.
SELECT row_no, file_name, text FROM ticket_extracts WHERE module = 'Karten'
