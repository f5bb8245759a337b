select messageId, messageId || '.json' as object_key, arg_max(body, (receive_count, sent_at)) as body
from queue_messages where queue = 'archive'
group by messageId
