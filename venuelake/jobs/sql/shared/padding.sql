'^[\s\p{Z}\x0B\x85]+|[\s\p{Z}\x0B\x85]+$'
