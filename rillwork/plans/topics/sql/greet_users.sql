SELECT seq, 'Hello ' || line || '!' AS greeting FROM topic_lines WHERE topic = 'users'
