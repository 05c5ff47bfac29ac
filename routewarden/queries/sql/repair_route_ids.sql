WITH $repairs
FROM repairs
