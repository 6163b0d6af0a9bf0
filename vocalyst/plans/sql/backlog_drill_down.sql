-- Published feedback of one customer.
SELECT row_no, customer, text, source FROM backlog_items WHERE customer = 'Stadt Nordhafen'
