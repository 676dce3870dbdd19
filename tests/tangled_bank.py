"""Generate a small synthetic bank dataset with frequent data quality issues of every kind.

Values are drawn from very small pools and timestamps from a coarse grid, so nulls, duplicates,
ties, overlaps and boundary values often coincide. The malformed lines and cells are intentional.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.tables import OPEN_END, make_sheet_rows, make_text_file_rows

_START_TIME = datetime(2024, 1, 29)
_SECOND = timedelta(seconds=1)
_CLIENTS = list(range(-2, 22))
_ACCOUNTS = [f"A{number}" for number in range(24)]
_CARDS = [f"C {number}" for number in range(24)] + [""]
_TERMINALS = [f"T{number}" for number in range(16)]
_PASSPORTS = [f"P{number}" for number in range(90)] + ["nan", "P1 "]
_CITIES = ["Омск", "Тверь", "тверь ", "Ufa"]
_MALFORMED_LINES = [
    "",
    "7",
    "1;2;3;4;5;6;7;8",
    "id;date;amount;card;type;result;terminal",
    "901;2024-02-30 10:00:00;1,00;C 1;DEPOSIT;SUCCESS;T1",
    "902;2024-03-01 24:00:00;1,00;C 1;DEPOSIT;SUCCESS;T1",
    "903;2024-03-01 10:00:00;1 200,5;C 1;DEPOSIT;SUCCESS;T1",
    "904;2024-03-01 10:00:00;1,005;C 1;DEPOSIT;SUCCESS;T1",
]


def generate_random_bank(seed: int) -> dict[str, list[tuple]]:
    return _RandomBankGenerator(seed).tables()


class _RandomBankGenerator(random.Random):
    def tables(self) -> dict[str, list[tuple]]:
        padded_cards = [f"{card} " for card in _CARDS] + [
            f" {card}" for card in _CARDS[:4]
        ]
        clients = self.history(_CLIENTS, self.client)
        accounts = self.history(_ACCOUNTS, self.account)
        cards = self.history(padded_cards, self.card)
        terminals = self.history([*_TERMINALS, None], self.terminal, null_starts=0)
        return {
            "clients_hist": clients,
            "accounts_hist": accounts,
            "cards_hist": cards,
            "terminals_hist": terminals,
            "bank_clients": self.source(_CLIENTS, clients, self.client),
            "bank_accounts": self.source(_ACCOUNTS, accounts, self.account),
            "bank_cards": self.source(padded_cards, cards, self.card),
            "fact_transactions": self.transactions(150, ids=range(100, 800)),
            "fact_blacklist": [
                (self.pick(_PASSPORTS), self.maybe(self.day())) for _ in range(9)
            ]
            + [(f" p-{number}", None) for number in range(45)],
            "load_marks": [
                ("BANK", "ACCOUNTS", _START_TIME + timedelta(days=8)),
                ("BANK", "CLIENTS", _START_TIME + timedelta(days=12)),
                ("OTHER", "CARDS", _START_TIME + timedelta(days=30)),
                ("XLSX", "TERMINALS", datetime(2025, 1, 1)),
            ],
            "inbox_lines": self.text_files(),
            "inbox_sheets": self.sheets(terminals),
            "bank_clients_next": self.source(
                _CLIENTS, clients, self.client, days_later=9
            ),
            "bank_accounts_next": self.source(
                _ACCOUNTS, accounts, self.account, days_later=9
            ),
            "bank_cards_next": self.source(
                padded_cards, cards, self.card, days_later=9
            ),
        }

    def maybe(self, value, null_rate=0.12):
        return None if self.random() < null_rate else value

    def pick(self, pool, null_rate=0.08):
        return self.maybe(self.choice(pool), null_rate)

    def time(self) -> datetime:
        grid_time = _START_TIME + timedelta(hours=12 * self.randrange(76))
        return grid_time + self.choice([0, 0, 0, -1, 1]) * _SECOND

    def day(self) -> date:
        return self.time().date()

    def expiry(self) -> datetime | None:
        return self.maybe(_START_TIME + timedelta(days=self.randrange(70)), 0.25)

    def client(self) -> tuple:
        return (
            self.pick(["Зорин", "ЗОРИН", "Зорина", " Горин"]),
            self.pick(["Ян", "Яна"]),
            self.pick(["Ильич", "Ильи"], 0.3),
            self.pick([date(1900, 1, 1), date(1980, 5, 5)]),
            self.pick(_PASSPORTS),
            self.expiry(),
            self.pick(_PASSPORTS + [f"+{number}" for number in range(90)], 0.2),
        )

    def account(self) -> tuple:
        return (self.expiry(), self.pick([*_CLIENTS, 99]))

    def card(self) -> tuple:
        return (self.pick([*_ACCOUNTS, "unknown"]),)

    def terminal(self) -> tuple:
        addresses = ['a;"b"\n', "c"]
        return (
            self.pick(["ATM", "POS"], 0.2),
            self.pick(_CITIES),
            self.pick(addresses, 0.2),
        )

    def changed(self, values: tuple, factory, rate=0.3) -> tuple:
        return tuple(
            new if self.random() < rate else old for old, new in zip(values, factory())
        )

    def history(self, keys, factory, null_starts=0.05) -> list[tuple]:
        rows = []
        for key in keys[:7] + keys[8:]:
            values = factory()
            updates = [self.time() for _ in range(self.choice([0, 0, 1, 2, 3, 7]))]
            starts = sorted(
                [datetime(2023, 1, 1), *updates, *updates[: self.randrange(2)]]
            )
            for start, next_start in zip(starts, [*starts[1:], None]):
                valid_to = next_start - _SECOND if next_start else OPEN_END
                end = self.choice(
                    [valid_to, valid_to, valid_to, valid_to, OPEN_END, self.time()]
                )
                row = (
                    key,
                    *values,
                    self.maybe(start, null_starts),
                    end,
                    self.choice("NNNNNNY"),
                )
                rows += [row] * self.choice([1, 1, 1, 1, 1, 2])
                values = self.changed(values, factory)
        return rows

    def source(self, keys, history, factory, days_later=0) -> list[tuple]:
        latest = {row[0]: row[1:-3] for row in history}
        delay = timedelta(days=days_later)
        return [
            (key, *self.changed(latest.get(key, factory()), factory), *timestamps)
            for key in keys
            for timestamps in [
                (self.maybe(self.time()), self.maybe(self.time() + delay, 0.4))
            ]
            if self.random() < 0.85
        ]

    def transactions(self, num_bursts: int, ids) -> list[tuple]:
        rows = []
        for _ in range(num_bursts):
            card = self.pick([*_CARDS, "C 1 ", "unknown", *[_CARDS[0]] * 12], 0.04)
            time = self.time() - self.choice([0, 600]) * _SECOND
            cents = 2000
            for _ in range(self.choice([1, 1, 2, 5, 16])):
                row = (
                    self.maybe(str(self.choice(ids)), 0.1),
                    self.maybe(time, 0.03),
                    self.maybe(Decimal(cents) / 100, 0.04),
                    card,
                    self.pick(
                        ["WITHDRAW", "WITHDRAW", "DEPOSIT", "PAYMENT", "payment"]
                    ),
                    self.pick(["SUCCESS"] * 4 + ["REJECT"] * 7 + ["TIMEOUT"], 0.03),
                    self.pick([*_TERMINALS, "t1"], 0.04),
                )
                rows += [row] * self.choice([1] * 9 + [2])
                time += (
                    self.choice([0, 60, 60, 60, 60, 400, 400, 400, 400, 1800, 1801])
                    * _SECOND
                )
                cents -= self.choice([0, 150, 150, 155, 155, 400])
        self.shuffle(rows)
        return rows

    def text_files(self) -> list[tuple]:
        file_names = [f"transactions_0{day}032024.txt" for day in (1, 2, 3, 4)]
        file_names += ["transactions_31022024.txt", "archive/transactions_28022024.txt"]
        file_names += ["transactions_05032024.txt\n", "transactions_05032024.csv"]
        rows = make_text_file_rows("transactions_06032024.txt")
        for file_name in file_names:
            lines = [
                ";".join("" if value is None else str(value) for value in row).replace(
                    ".", sep
                )
                for row in self.transactions(12, ids=range(650, 1050))
                for sep in self.choice(",,.")
            ]
            rows += make_text_file_rows(
                file_name, *lines, *self.sample(_MALFORMED_LINES, 5)
            )
        return rows

    def sheets(self, history) -> list[tuple]:
        state = {key: self.terminal() for key in _TERMINALS}
        state |= {row[0]: row[1:-3] for row in history if row[0]}
        rows = make_sheet_rows("terminals_draft.xlsx", ["T1", "ATM"]) + make_sheet_rows(
            "terminals_05032024.xlsx"
        )
        for day in (1, 2, 4, 7):
            state = {
                key: self.changed(old, self.terminal, 0.15)
                for key, old in state.items()
            }
            snapshot = [
                [key, *values] for key, values in state.items() if self.random() < 0.8
            ]
            snapshot += [
                [self.choice(_TERMINALS), *self.terminal(), "more"],
                snapshot[0],
            ]
            snapshot += [[self.choice(_TERMINALS), "nan"], ["None", "ATM", "", "NaT"]]
            snapshot += [[], ["", "POS"]] if day == 2 else []
            rows += make_sheet_rows(f"terminals_0{day}032024.xlsx", *snapshot)
        for day in (1, 2, 3, 4, 5):
            dates = [str(self.day()) for _ in range(6)] + [
                "",
                "NaT",
                "2024-02-30",
                "2024-3-1",
            ]
            entries = [[self.pick(dates), self.pick(_PASSPORTS[:40])] for _ in range(8)]
            rows += make_sheet_rows(
                f"passport_blacklist_0{day}032024.xlsx", *entries, entries[0], []
            )
        return rows
