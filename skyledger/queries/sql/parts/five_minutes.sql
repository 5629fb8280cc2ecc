$1::HUGEINT - ($1 % 300 + 300) % 300
