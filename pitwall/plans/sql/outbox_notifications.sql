select messageId, receive_count, body as text from queue_messages where queue = 'notify'
